SELECT id, regexp_replace(scale_text, '[一-龥]', '', 'g') AS stripped_text,
       coalesce(regexp_full_match(
           scale_text,
           '(?i)[\s\v]*[+-]?(inf|infinity|nan|(\d+(_\d+)*\.?|(\d+(_\d+)*)?\.\d+(_\d+)*)(e[+-]?\d+(_\d+)*)?)[\s\v]*'
       ), false) AS is_numeric
FROM certificates
