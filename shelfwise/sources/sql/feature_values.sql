SELECT *, generate_subscripts(features, 1)::INT AS feature, unnest(features) AS x FROM {{complete_points}}
