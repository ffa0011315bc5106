SELECT * FROM {{labelled_alerts}}
