-- Both export formats loaded into one typed moments table.
SELECT * FROM loaded
