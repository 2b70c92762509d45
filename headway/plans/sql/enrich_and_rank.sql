-- Orders above 250,000 with their customer's segment, numbered by amount over all joined rows.
WITH j AS (
    SELECT o.o_orderkey, c.c_mktsegment AS desk, o.o_totalprice AS amount,
           row_number() OVER (ORDER BY o.o_totalprice DESC, o.o_orderkey ASC, c.c_mktsegment ASC NULLS FIRST) AS rn
    FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
)
SELECT o_orderkey, desk, amount, rn::INTEGER AS rn FROM j WHERE amount > 250000
