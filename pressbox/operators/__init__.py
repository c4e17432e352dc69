"""DataFrame-to-DataFrame transformations that neither handle paths nor publish output.

Most are lazy. Operators that reuse an intermediate result or need its size eagerly materialize it
to the shared directory.
"""
