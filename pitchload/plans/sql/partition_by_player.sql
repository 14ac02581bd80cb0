SELECT * FROM positioning
