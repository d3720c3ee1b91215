-- Days with a bulk intake: loader 1 and strictly more than 10000 new clients.
SELECT source, CAST(loaded_at AS DATE) AS refresh_day, count(*) AS n_loads, max(new_clients) AS max_new_clients
FROM loads WHERE loader_id = 1 AND new_clients > 10000
GROUP BY 1, 2
