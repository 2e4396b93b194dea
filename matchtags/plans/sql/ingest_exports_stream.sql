-- Both export formats loaded into one typed moments table, as the streaming load leaves it.
SELECT * FROM loaded
