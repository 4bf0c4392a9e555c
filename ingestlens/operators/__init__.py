"""DataFrame transformations for each stage of the pipeline, and the building blocks they share."""
