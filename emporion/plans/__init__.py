"""Jobs: loads, warehouse build, reports, profiles and models."""
