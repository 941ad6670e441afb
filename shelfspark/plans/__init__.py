"""Jobs, sinks and the named runs of every query over a folder of store tables."""
