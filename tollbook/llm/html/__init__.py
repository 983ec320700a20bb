"""Main-text extraction from web pages using a recurrent block classifier. The entry point is `extraction`."""
