SELECT msg_id, ts, row_number() OVER in_order - 1 AS position,
       if(lead(msg_id, 2) OVER in_order IS NULL, NULL,
          [msg_id, lead(msg_id) OVER in_order, lead(msg_id, 2) OVER in_order]) AS window_ids
FROM page_views
WINDOW in_order AS (ORDER BY ts NULLS LAST, msg_id)
