SELECT
    if(source_table IN ('messages', 'users', 'user_subscriptions'), source_table, 'unrouted')
        AS event_table,
    *
FROM change_feed
