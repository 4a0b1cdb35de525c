"""Report operators: lazy ``DataFrame -> DataFrame`` functions over the trips table."""
