-- with: oltp_extract
SELECT * FROM oltp_extract
