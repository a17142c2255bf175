SELECT feature_a AS feature, correlation
FROM ${weather_correlation_matrix}
WHERE feature_b = 'total_sessions_daily' AND feature_a <> feature_b
