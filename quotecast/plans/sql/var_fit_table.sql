-- VAR(5) with intercept per requested pair: least squares on the scaled exact panel,
-- normal equations solved by Gauss-Jordan elimination with partial pivoting.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT symbol AS symbol_a, symbol_b FROM forecast_requests
  WHERE model = 'VAR' AND symbol IS NOT NULL AND symbol_b IS NOT NULL AND symbol <> symbol_b
), p AS (
  SELECT id, base_currency, "timestamp", CAST(amount AS DOUBLE) AS price FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
), panel AS (
  SELECT pr.symbol_a, pr.symbol_b, a."timestamp", a.id AS id_a, b.id AS id_b, a.price AS x_a, b.price AS x_b
  FROM pairs pr
  JOIN p a ON a.base_currency = pr.symbol_a
  JOIN p b ON b.base_currency = pr.symbol_b AND b."timestamp" = a."timestamp"
), scaled AS (
  SELECT symbol_a, symbol_b, "timestamp", id_a, id_b,
    CASE WHEN max(x_a) OVER g = min(x_a) OVER g THEN x_a - min(x_a) OVER g
         ELSE (x_a - min(x_a) OVER g) / (max(x_a) OVER g - min(x_a) OVER g) END AS za,
    CASE WHEN max(x_b) OVER g = min(x_b) OVER g THEN x_b - min(x_b) OVER g
         ELSE (x_b - min(x_b) OVER g) / (max(x_b) OVER g - min(x_b) OVER g) END AS zb
  FROM panel WINDOW g AS (PARTITION BY symbol_a, symbol_b)
), lagged AS (
  SELECT symbol_a, symbol_b, "timestamp", za, zb,
    row_number() OVER w AS rn, count(*) OVER (PARTITION BY symbol_a, symbol_b) AS n,
    [1.0::DOUBLE, lag(za, 1) OVER w, lag(za, 2) OVER w, lag(za, 3) OVER w, lag(za, 4) OVER w, lag(za, 5) OVER w,
     lag(zb, 1) OVER w, lag(zb, 2) OVER w, lag(zb, 3) OVER w, lag(zb, 4) OVER w, lag(zb, 5) OVER w] AS x
  FROM scaled WINDOW w AS (PARTITION BY symbol_a, symbol_b ORDER BY "timestamp", id_a, id_b)
), fit_rows AS (
  SELECT * FROM lagged WHERE rn >= 6
), usable AS (
  SELECT symbol_a, symbol_b FROM lagged GROUP BY ALL
  HAVING count(*) >= 16 AND max(za) > min(za) AND max(zb) > min(zb)
), cells AS (
  SELECT f.symbol_a, f.symbol_b, r1.i, r2.j,
    sum(f.x[r1.i + 1] * CASE WHEN r2.j < 11 THEN f.x[r2.j + 1] WHEN r2.j = 11 THEN f.za ELSE f.zb END) AS v
  FROM fit_rows f JOIN usable USING (symbol_a, symbol_b), range(11) r1(i), range(13) r2(j)
  GROUP BY ALL
), mat AS (
  SELECT symbol_a, symbol_b, list(r ORDER BY i) AS m
  FROM (SELECT symbol_a, symbol_b, i, list(v ORDER BY j) AS r FROM cells GROUP BY ALL)
  GROUP BY ALL
), gj(symbol_a, symbol_b, k, m) AS (
  SELECT symbol_a, symbol_b, 0, m FROM mat
  UNION ALL
  SELECT symbol_a, symbol_b, k + 1, e.m2 FROM (
    SELECT gj.symbol_a, gj.symbol_b, gj.k, gj.m,
      gj.k + list_position(
        list_transform(range(gj.k, 11), lambda i: abs(gj.m[i + 1][gj.k + 1])),
        list_max(list_transform(range(gj.k, 11), lambda i: abs(gj.m[i + 1][gj.k + 1])))) - 1 AS piv
    FROM gj WHERE gj.k < 11
  ) s, LATERAL (
    SELECT list_transform(range(11), lambda i:
      CASE WHEN i = s.k THEN list_transform(w.sw[s.k + 1], lambda v: v / w.sw[s.k + 1][s.k + 1])
           ELSE list_transform(range(13), lambda j:
             w.sw[i + 1][j + 1] - w.sw[i + 1][s.k + 1] * w.sw[s.k + 1][j + 1] / w.sw[s.k + 1][s.k + 1]) END) AS m2
    FROM (SELECT list_transform(range(11), lambda i:
            CASE WHEN i = s.k THEN s.m[s.piv + 1] WHEN i = s.piv THEN s.m[s.k + 1] ELSE s.m[i + 1] END) AS sw) w
  ) e
)
SELECT symbol_a, symbol_b, eq.equation,
  m[1][eq.col], m[2][eq.col], m[3][eq.col], m[4][eq.col], m[5][eq.col], m[6][eq.col],
  m[7][eq.col], m[8][eq.col], m[9][eq.col], m[10][eq.col], m[11][eq.col]
FROM gj, (VALUES ('a', 12), ('b', 13)) eq(equation, col)
WHERE k = 11
