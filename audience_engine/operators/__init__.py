"""DataFrame-to-DataFrame building blocks of the audience and delivery jobs."""
