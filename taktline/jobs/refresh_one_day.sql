SELECT * FROM ${process_statistics} WHERE process_date = DATE '2024-02-29'
