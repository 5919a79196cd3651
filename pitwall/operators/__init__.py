"""DataFrame -> DataFrame building blocks: delivery state, rankings, row changes, history."""
