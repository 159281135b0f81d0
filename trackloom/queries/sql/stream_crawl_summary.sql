FROM {{crawl_summary}}
