-- Five recursive hourly forecasts per symbol from its saved LSTM, run cell by cell.
WITH RECURSIVE p AS (
  SELECT base_currency, "timestamp", id, CAST(amount AS DOUBLE) AS price,
    row_number() OVER (PARTITION BY base_currency ORDER BY "timestamp" DESC, id DESC) AS recency
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
), w AS (
  SELECT base_currency, max("timestamp") AS last_ts, list(price ORDER BY "timestamp", id) AS prices
  FROM p WHERE recency <= 10 GROUP BY base_currency HAVING count(*) = 10
), m AS (
  SELECT w.base_currency, w.last_ts, s.units AS u, s.kernel AS k, s.recurrent_kernel AS rk, s.bias AS b,
    s.dense_kernel AS dk, s.dense_bias AS db, s.data_min AS lo,
    CASE WHEN s.data_max = s.data_min THEN 1.0 ELSE s.data_max - s.data_min END AS r,
    list_transform(w.prices, lambda x: (x - s.data_min)
      / CASE WHEN s.data_max = s.data_min THEN 1.0 ELSE s.data_max - s.data_min END) AS win
  FROM w JOIN saved_models s ON s.base_currency = w.base_currency
), run(base_currency, i, win, h, c, preds) AS (
  SELECT base_currency, 0, win, list_transform(range(u), lambda j: CAST(0 AS DOUBLE)), list_transform(range(u), lambda j: CAST(0 AS DOUBLE)),
         CAST([] AS DOUBLE[]) FROM m
  UNION ALL
  SELECT run.base_currency, run.i + 1,
    CASE WHEN run.i % 10 = 9 THEN list_append(run.win[2:], nxt.pred) ELSE run.win END,
    CASE WHEN run.i % 10 = 9 THEN list_transform(range(m.u), lambda j: CAST(0 AS DOUBLE)) ELSE nxt.h END,
    CASE WHEN run.i % 10 = 9 THEN list_transform(range(m.u), lambda j: CAST(0 AS DOUBLE)) ELSE nxt.c END,
    CASE WHEN run.i % 10 = 9 THEN list_append(run.preds, nxt.pred) ELSE run.preds END
  FROM run JOIN m USING (base_currency),
  LATERAL (
    SELECT z.h, z.c, list_sum(list_transform(range(m.u), lambda j: m.dk[j + 1] * z.h[j + 1])) + m.db AS pred
    FROM (
      SELECT list_transform(range(m.u), lambda j:
               (1 / (1 + exp(-g.z[3 * m.u + j + 1]))) * tanh(
                 (1 / (1 + exp(-g.z[m.u + j + 1]))) * run.c[j + 1]
                 + (1 / (1 + exp(-g.z[j + 1]))) * tanh(g.z[2 * m.u + j + 1]))) AS h,
             list_transform(range(m.u), lambda j:
                 (1 / (1 + exp(-g.z[m.u + j + 1]))) * run.c[j + 1]
                 + (1 / (1 + exp(-g.z[j + 1]))) * tanh(g.z[2 * m.u + j + 1])) AS c
      FROM (
        SELECT list_transform(range(4 * m.u), lambda q:
          run.win[run.i % 10 + 1] * m.k[q + 1]
          + list_sum(list_transform(range(m.u), lambda j: run.h[j + 1] * m.rk[j + 1][q + 1]))
          + m.b[q + 1]) AS z
      ) g
    ) z
  ) nxt
  WHERE run.i < 50
)
SELECT m.base_currency, CAST(s.step AS INTEGER) AS step,
  m.last_ts + to_hours(s.step) AS "timestamp",
  run.preds[s.step] * m.r + m.lo AS forecast
FROM run JOIN m USING (base_currency), range(1, 6) s(step)
WHERE run.i = 50
