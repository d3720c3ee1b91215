-- Every load labelled routine, relevant or reshuffle by rows loaded; NULL stays NULL.
SELECT load_id, source, loaded_at, rows_loaded,
       CASE WHEN rows_loaded < 500 THEN 'routine' WHEN rows_loaded < 10000 THEN 'relevant'
            WHEN rows_loaded >= 10000 THEN 'reshuffle' END AS volume_class
FROM loads
