-- with: feed
SELECT * FROM feed_clean
