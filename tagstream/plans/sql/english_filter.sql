SELECT * FROM statuses WHERE lang = 'en'
