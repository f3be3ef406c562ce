SELECT * FROM write_csv_feed
