-- The EOI records of the latest valid month.
SELECT * FROM ${dated_records} QUALIFY period = max(period) OVER ()
