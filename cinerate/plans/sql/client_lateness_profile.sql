SELECT client, count(*) AS n_events,
       100.0 * avg(CASE WHEN (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 > 3600 THEN 1.0 ELSE 0.0 END) AS pct_over_1h,
       100.0 * avg(CASE WHEN (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 > 259200 THEN 1.0 ELSE 0.0 END) AS pct_over_3d,
       max((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6) AS max_lateness_sec
FROM rating_events GROUP BY client
