-- Every ordered pair of a daily row's numbers; x and y are null unless both are known.
WITH cells AS {daily_cells}
SELECT a.symbol, a.column_name AS column1, b.column_name AS column2,
       CASE WHEN b.v IS NOT NULL THEN a.v END AS x, CASE WHEN a.v IS NOT NULL THEN b.v END AS y
FROM cells a JOIN cells b USING (row_id)
