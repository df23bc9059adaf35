-- with: oltp_extract oltp_load
SELECT * FROM oltp_dim_date
