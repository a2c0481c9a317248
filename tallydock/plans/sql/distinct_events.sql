SELECT DISTINCT * FROM campaign_events
