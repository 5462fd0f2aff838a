SELECT 'recommendations' AS topic, * EXCLUDE (recommendation) FROM live_recommendations
UNION ALL BY NAME
SELECT 'steps' AS topic, * FROM live_steps
