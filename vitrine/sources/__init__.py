"""Reading and writing tables, crawl files and exports."""
