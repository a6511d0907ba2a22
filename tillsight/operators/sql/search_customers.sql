-- Active customers, flagging those who owe.
SELECT id, name, phone, credit_limit, balance, balance > 0 AS has_debt FROM customers WHERE is_active
