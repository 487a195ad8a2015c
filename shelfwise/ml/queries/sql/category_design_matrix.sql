WITH used AS (
    FROM {{complete_points}} WHERE segment IS NOT NULL AND hour_of_day IS NOT NULL
), numbered AS (
    SELECT segment, (row_number() OVER (ORDER BY count(*) DESC, segment) - 1)::INT AS segment_index,
           count(*) OVER () AS k
    FROM used
    GROUP BY segment
)
SELECT point_id, segment_index, segment, label,
       [(place = segment_index)::DOUBLE FOR place IN range(k - 1)] || [hour_of_day::DOUBLE] || features AS design
FROM used JOIN numbered USING (segment)
