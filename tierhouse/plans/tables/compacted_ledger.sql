SELECT * FROM gl_transactions
