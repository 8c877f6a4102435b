"""shelfwise: retail feeds to a cleaned, keyed star schema and its reports, as Spark jobs and streams."""
