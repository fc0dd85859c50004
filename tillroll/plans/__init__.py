"""Jobs: cleaning, the warehouse build, business reports and analytics."""
