SELECT * EXCLUDE (crawl, kind) FROM keyed_documents WHERE crawl = 2 AND kind = 'flag'
