SELECT * EXCLUDE (crawl, kind) FROM keyed_documents WHERE crawl = 1 AND kind = 'phone'
