-- The last fund row of each fund date.
SELECT fund_date, id, type, balance FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY fund_date ORDER BY id DESC) AS r FROM cash_fund
) WHERE r = 1
