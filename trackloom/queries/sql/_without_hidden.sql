-- Expression: html without its comments, scripts and styles.
regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!doctype[^>]*>', ' ', 'g')
