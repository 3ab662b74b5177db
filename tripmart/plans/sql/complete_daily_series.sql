SELECT * FROM series_complete
