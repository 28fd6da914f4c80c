"""Column expressions (`columns`) and the grok pattern compiler (`grok`)."""
