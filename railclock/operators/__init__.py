"""DataFrame transformations shared by the warehouse jobs, the streams and the reports."""
