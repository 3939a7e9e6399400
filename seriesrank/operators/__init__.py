"""DataFrame-to-DataFrame operators over keyed daily series."""
