-- A restartable stream ends with the distinct lines.
{=order_line_dedup}
