SELECT * FROM labeled_points WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
