"""Operators: DataFrame -> DataFrame functions over keyed, ordered rows."""
