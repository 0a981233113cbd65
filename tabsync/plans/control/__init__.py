"""Control table queries and the table lineage derived from load configs."""
