-- Once it has caught up, the stream holds exactly the reporting view.
SELECT * FROM monthly_revenue
