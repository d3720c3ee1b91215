-- Every load labelled refresh, reshuffle or routine by its new clients.
SELECT load_id, source, loaded_at, new_clients,
       CASE WHEN new_clients > 10000 THEN 'refresh' WHEN new_clients > 0 THEN 'reshuffle' ELSE 'routine' END AS load_class
FROM loads
