SELECT * FROM genre_performance
