SELECT * FROM approval_history
