"""Jobs and reports over a folder of delivered feeds."""
