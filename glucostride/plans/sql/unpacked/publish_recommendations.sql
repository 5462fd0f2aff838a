SELECT *, json_object('account', account, 'total_steps', total_steps,
    'avg_glucose', avg_glucose, 'recommendation', recommendation)::VARCHAR AS payload
FROM live_recommendations
