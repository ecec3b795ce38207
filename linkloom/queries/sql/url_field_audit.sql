SELECT line_url, url, ad_id, if(url IS NULL, 'no_url', 'different') AS problem
FROM records WHERE url IS NULL OR url != line_url
