SELECT account, window_end, total_steps, avg_glucose FROM live_recommendations
