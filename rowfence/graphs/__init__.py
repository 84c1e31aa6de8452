"""Graph analyses of transitive access and table lineage."""
