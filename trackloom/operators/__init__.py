"""DataFrame transformations that plan a crawl and turn its pages and logs into tables."""
