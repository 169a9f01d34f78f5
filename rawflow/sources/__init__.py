"""Sources: landed HTTP pages, their page chains, and the live paginated API reader."""
