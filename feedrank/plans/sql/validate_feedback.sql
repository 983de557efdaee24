-- Each distinct event's verdict and first failing check.
SELECT DISTINCT event_id,
       coalesce(user_id IS NOT NULL AND news_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate'), false) AS valid,
       CASE WHEN user_id IS NULL THEN 'missing_user'
            WHEN news_id IS NULL OR news_id < 0 THEN 'bad_news_id'
            WHEN action IS NULL OR action NOT IN ('click', 'like', 'hate') THEN 'bad_action' END AS reason
FROM feedback
