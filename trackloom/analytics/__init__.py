"""Reports on the extracted timetable and on the health of the crawl that produced it."""
