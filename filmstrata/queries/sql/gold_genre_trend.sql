SELECT * FROM genre_trend
