SELECT x::INT AS x,
       (SELECT avg(exp(-pow(x - target, 2) / 18)) FROM labeled_points WHERE isfinite(target)) / (3 * sqrt(2 * pi()))
           AS density
FROM range(-20, 31) grid(x)
