"""Jobs that write tables: loading, cleaning with quarantine, month restatement and whole report runs."""
