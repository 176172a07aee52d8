"""Writers for the pipeline's outputs."""
