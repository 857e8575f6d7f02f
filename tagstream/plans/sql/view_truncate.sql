SELECT hashtag, count FROM realtime_view WHERE false
