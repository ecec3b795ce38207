SELECT kind, lane, row_key, doc FROM keyed_documents WHERE crawl = 1
